"""Signatures for licenses and rights statements, derived from the public license texts.

A signature is a regular expression over words joined by single spaces, so ``2.0`` is written as
``2 0`` and ``BY-NC`` as ``by nc``. An underscore matches any single word. Uppercase words are the
rule's keywords: every match contains at least one of them as a whole word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Tier(NamedTuple):
    """Priority and confidence of a rule category. ``base`` tier detections are never suppressed."""

    priority: int
    confidence: float
    base: bool = False


class Rule(NamedTuple):
    """A signature with its label and tier. Unlabeled rules only suppress other detections."""

    label: str | None
    signature: str
    tier: Tier

    @property
    def keywords(self) -> list[str]:
        return sorted(
            {word.lower() for word in re.findall(r"\d*[A-Z][A-Z\d]*", self.signature)}
        )


NEGATION_TIER = Tier(4, 0.0)
IDENTIFIER_TIER = Tier(3, 1.0)
LICENSE_TEXT_TIER = Tier(2, 0.95)
BASE_TIER = Tier(2, 0.9, base=True)
NAME_TIER = Tier(2, 0.85)
MENTION_TIER = Tier(1, 0.5)

LICENSE_PATTERN = "licen[sc]e"
VERSION_PATTERN = "(version |ver |v |v)?"

_BASE_SIGNATURES = """
mit: under the MIT license
apache-2: APACHE license version 2
cc-by-nc: CC by nc
"""

# False positives: phrases that contain a signature but mean something else.
_NEGATION_SIGNATURES = f"""
-: (not|never|no longer)( yet)? (in|into|part of) the public DOMAIN
-: public DOMAIN (name|names|controller|registry|server)
-: (not|never) (licensed|released|distributed|available) under the (gnu )?(GPL|LGPL|AGPL)
-: (in)?compatible with the (gnu )?(GPL|LGPL|AGPL)
-: (GPL|LGPL) (in)?compatib(le|ility)
-: (sent|send|sends|copied|added|put)( _){{0,2}} (in|on|as|a) CC by
-: (poetic|creative) (and|or) ARTISTIC {LICENSE_PATTERN}
-: (take|takes|took|taken|taking|some|little|of) ARTISTIC {LICENSE_PATTERN}
"""

# Excerpts from the license texts.
_LICENSE_TEXT_SIGNATURES = f"""
mit: permission is HEREBY granted free of charge to any person obtaining a copy
mit: shall be included in all copies or substantial PORTIONS of the software
isc: distribute this software for any purpose with or without fee is HEREBY granted
bsd: REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd: REDISTRIBUTIONS of source code must retain the above copyright notice
bsd-3-clause: may be used to ENDORSE or promote products derived from this software
bsd-4-clause: all advertising materials MENTIONING features or use of this software
apache-2: terms and conditions for use REPRODUCTION and distribution
apache-2: licensed to the APACHE software foundation asf under one or more contributor
apache-1.1: this product includes software developed by the APACHE software foundation
gpl-3: the GNU general public license is a free copyleft license for software
gpl-2: the GNU general public license is intended to guarantee your freedom to share and change free
agpl-3: specifically designed to ensure COOPERATION with the community in the case of network
lgpl-3: this version of the GNU lesser general public license incorporates the terms
mpl-2: this source code form is subject to the terms of the MOZILLA public license( v 2 0)?
mpl-2: this source code form is INCOMPATIBLE with secondary licenses
zlib: the origin of this software must not be MISREPRESENTED
zlib: altered source versions must be PLAINLY marked as such
bsl-1: permission is HEREBY granted free of charge to any person or organization obtaining
unlicense: this is free and UNENCUMBERED software released into the public domain
cc0: has WAIVED all copyright and related or neighbou?ring rights
cc0: has dedicated the work to the public DOMAIN by waiving all
beerware: you can buy me a BEER in return
json: the software shall be used for good not EVIL
ncsa: to deal with the software without RESTRICTION
openssl: this product includes software developed by the OPENSSL project
postgresql: without fee and without a written agreement is HEREBY granted
hpnd: for any purpose and without fee is HEREBY granted provided that the above copyright
fsfap: are permitted in any medium without ROYALTY provided the copyright notice
fsful: gives UNLIMITED permission to copy and or distribute it
gfdl: with no INVARIANT sections no front cover texts and no back cover texts
ofl: (with|no) reserved FONT names?
artistic: maintains some SEMBLANCE of artistic control
lppl: this work has the LPPL maintenance status
sqlite-blessing: in place of a legal notice here is a BLESSING
us-government-work: (is|as) a work of the (united states|u s|us)( federal)? GOVERNMENT
proprietary: (UNAUTHORIZED|UNAUTHORISED) (copying|reproduction|distribution)( _){{0,8}} prohibited
proprietary: no part of this (publication|book|work|document|site|website) may be REPRODUCED
proprietary: may not be (published|reproduced) broadcast REWRITTEN or redistributed
proprietary: (PROPRIETARY and confidential|confidential and PROPRIETARY)
non-commercial: for (personal (and )?)?(non COMMERCIAL|NONCOMMERCIAL) (use|purposes) only
research-only: for (ACADEMIC|RESEARCH|EDUCATIONAL) (use|purposes) only
no-data-mining: text and data MINING( _){{0,6}} (reserved|prohibited)
"""

_NAME_SIGNATURES = f"""
mit: MIT( x11| expat)? {LICENSE_PATTERN}d?
mit: {LICENSE_PATTERN}s? MIT
mit: EXPAT {LICENSE_PATTERN}
mit: der MIT lizenz
mit: (licencia|licenza|licença) MIT
mit-0: MIT no attribution
x11: X11 {LICENSE_PATTERN}
isc: ISC {LICENSE_PATTERN}
apache-2: APACHE (software )?{LICENSE_PATTERN} {VERSION_PATTERN}2( 0)?
apache-2: APACHE {VERSION_PATTERN}2( 0)? {LICENSE_PATTERN}
apache-2: APACHE org licenses license 2 0
apache-2: ({LICENSE_PATTERN}|licencia|under) APACHE 2( 0)?
apache-2: APACHE lizenz {VERSION_PATTERN}2( 0)?
apache-1.1: APACHE (software )?{LICENSE_PATTERN} {VERSION_PATTERN}1 1
apache-1: APACHE (software )?{LICENSE_PATTERN} {VERSION_PATTERN}1 0
0bsd: (zero clause BSD|BSD zero clause|0BSD)
bsd-1-clause: (BSD 1 clause|1 clause BSD)
bsd-2-clause: (BSD (2|two) clause|(2|two) clause BSD)
bsd-2-clause: (simplified BSD|FREEBSD) {LICENSE_PATTERN}
bsd-2-clause-patent: BSD 2 clause (plus )?patent
bsd-3-clause: (BSD (3|three) clause|(3|three) clause BSD)
bsd-3-clause: (new|modified|revised) BSD {LICENSE_PATTERN}
bsd-3-clause-clear: (clear BSD {LICENSE_PATTERN}|BSD 3 clause clear)
bsd-4-clause: (BSD (4|four) clause|(4|four) clause BSD|original BSD {LICENSE_PATTERN})
gpl-1: GNU general public {LICENSE_PATTERN} {VERSION_PATTERN}1
gpl-2: GNU general public {LICENSE_PATTERN} {VERSION_PATTERN}2
gpl-3: GNU general public {LICENSE_PATTERN} {VERSION_PATTERN}3
gpl-2: GNU general public {LICENSE_PATTERN} as published by( _){{3,6}} version 2
gpl-3: GNU general public {LICENSE_PATTERN} as published by( _){{3,6}} version 3
gpl-2: version 2 of the GNU general public {LICENSE_PATTERN}
gpl-3: version 3 of the GNU general public {LICENSE_PATTERN}
gpl-2: (GPL {VERSION_PATTERN}2|GPLV2|GPL2)
gpl-3: (GPL {VERSION_PATTERN}3|GPLV3|GPL3)
lgpl-2: GNU library general public {LICENSE_PATTERN}
lgpl-2.1: LESSER general public {LICENSE_PATTERN} {VERSION_PATTERN}2 1
lgpl-3: LESSER general public {LICENSE_PATTERN} {VERSION_PATTERN}3
lgpl-2.1: LESSER general public {LICENSE_PATTERN} as published by( _){{3,6}} version 2 1
lgpl-3: LESSER general public {LICENSE_PATTERN} as published by( _){{3,6}} version 3
lgpl-2.1: (LGPL {VERSION_PATTERN}2|LGPLV2) 1
lgpl-3: (LGPL {VERSION_PATTERN}3|LGPLV3)
agpl-1: AFFERO general public {LICENSE_PATTERN} {VERSION_PATTERN}1
agpl-3: AFFERO general public {LICENSE_PATTERN} {VERSION_PATTERN}3
agpl-3: AFFERO general public {LICENSE_PATTERN} as published by( _){{3,6}} version 3
agpl-3: (AGPL {VERSION_PATTERN}3|AGPLV3|AFFERO gpl {VERSION_PATTERN}3)
classpath-exception: CLASSPATH exception
gcc-exception: GCC runtime library exception
llvm-exception: with LLVM exceptions?
gfdl-1.1: GNU free documentation {LICENSE_PATTERN} {VERSION_PATTERN}1 1
gfdl-1.2: GNU free documentation {LICENSE_PATTERN} {VERSION_PATTERN}1 2
gfdl-1.3: GNU free documentation {LICENSE_PATTERN} {VERSION_PATTERN}1 3
mpl-1: (MOZILLA public {LICENSE_PATTERN}|MPL) {VERSION_PATTERN}1 0
mpl-1.1: (MOZILLA public {LICENSE_PATTERN}|MPL) {VERSION_PATTERN}1 1
mpl-2: (MOZILLA public {LICENSE_PATTERN}|MPL) {VERSION_PATTERN}2( 0)?
npl: NETSCAPE public {LICENSE_PATTERN}
epl-1: (ECLIPSE public {LICENSE_PATTERN}|EPL) {VERSION_PATTERN}1 0
epl-2: (ECLIPSE public {LICENSE_PATTERN}|EPL) {VERSION_PATTERN}2 0
edl-1: ECLIPSE distribution {LICENSE_PATTERN}
cpl-1: common public (LICENSE|LICENCE)
ipl-1: IBM public {LICENSE_PATTERN}
cddl: common development and distribution (LICENSE|LICENCE)
cddl-1: CDDL {VERSION_PATTERN}1 0
cddl-1.1: CDDL {VERSION_PATTERN}1 1
eupl-1.1: (european UNION public {LICENSE_PATTERN}|EUPL) {VERSION_PATTERN}1 1
eupl-1.2: (european UNION public {LICENSE_PATTERN}|EUPL) {VERSION_PATTERN}1 2
cecill-2: CECILL {VERSION_PATTERN}2
cecill-b: CECILL b
cecill-c: CECILL c
artistic-1: ARTISTIC {LICENSE_PATTERN} {VERSION_PATTERN}1( 0)?
artistic-2: ARTISTIC {LICENSE_PATTERN} {VERSION_PATTERN}2( 0)?
perl: under the same terms as PERL( 5)? itself
ruby: under the same terms as RUBY
python-2: PYTHON software foundation {LICENSE_PATTERN}
php: (the PHP {LICENSE_PATTERN}|PHP {LICENSE_PATTERN} {VERSION_PATTERN}3)
zpl: ZOPE public {LICENSE_PATTERN}
zlib: ZLIB( libpng)? {LICENSE_PATTERN}
bsl-1: BOOST software {LICENSE_PATTERN}
ncsa: (university of illinois )?NCSA open source {LICENSE_PATTERN}
postgresql: POSTGRESQL {LICENSE_PATTERN}
openssl: OPENSSL {LICENSE_PATTERN}
openldap: OPENLDAP public {LICENSE_PATTERN}
unicode: UNICODE (inc )?{LICENSE_PATTERN}
w3c: W3C (software|document)( and document)?( notice and)? {LICENSE_PATTERN}
vim: VIM {LICENSE_PATTERN}
afl: ACADEMIC free {LICENSE_PATTERN}
osl: open software (LICENSE|LICENCE) {VERSION_PATTERN}[123]
ecl-2: EDUCATIONAL community {LICENSE_PATTERN}
upl-1: universal PERMISSIVE {LICENSE_PATTERN}
ms-pl: MICROSOFT public {LICENSE_PATTERN}
ms-rl: MICROSOFT reciprocal {LICENSE_PATTERN}
apsl: APPLE public source {LICENSE_PATTERN}
qpl: q public (LICENSE|LICENCE)
spl: sun public (LICENSE|LICENCE)
cpal: common public ATTRIBUTION {LICENSE_PATTERN}
rpl: RECIPROCAL public {LICENSE_PATTERN}
sleepycat: SLEEPYCAT {LICENSE_PATTERN}
lppl: LATEX project public {LICENSE_PATTERN}
nasa-1.3: NASA open source agreement
mulan-psl: MULAN (psl|permissive software {LICENSE_PATTERN})
blueoak-1: blue OAK model {LICENSE_PATTERN}
ofl: (sil )?open FONT {LICENSE_PATTERN}
ubuntu-font: UBUNTU font {LICENSE_PATTERN}
cern-ohl: CERN (ohl|open hardware {LICENSE_PATTERN})
unlicense: (the UNLICENSE|UNLICENSE org)
wtfpl: WTFPL
beerware: (BEERWARE|BEER ware) {LICENSE_PATTERN}
sspl: server side public (LICENSE|LICENCE)
busl: business source (LICENSE|LICENCE)
fsl: functional source (LICENSE|LICENCE)
elastic: ELASTIC {LICENSE_PATTERN}
commons-clause: COMMONS clause
polyform-noncommercial: POLYFORM noncommercial
polyform-shield: POLYFORM shield
polyform-small-business: POLYFORM small business
hippocratic: HIPPOCRATIC {LICENSE_PATTERN}
openrail: (OPENRAIL|CREATIVEML open rail|responsible ai (LICENSE|LICENCE))
odbl: (open DATABASE {LICENSE_PATTERN}|ODBL)
odc-by: (open data COMMONS attribution|ODC by)
pddl: (public DOMAIN dedication and {LICENSE_PATTERN}|ODC pddl)
cdla-permissive: (CDLA|community data LICENSE agreement) permissive
cdla-sharing: (CDLA|community data LICENSE agreement) sharing
ogl-uk: open GOVERNMENT {LICENSE_PATTERN}
ogl-canada: open GOVERNMENT {LICENSE_PATTERN} canada
open-parliament: open PARLIAMENT {LICENSE_PATTERN}
crown-copyright: CROWN copyright
etalab: licence OUVERTE
dl-de: DATENLIZENZ deutschland
free-art: (free art (LICENSE|LICENCE)|LICENCE art libre)
opl: open publication (LICENSE|LICENCE)
cc0: (CC0|CC zero|creative COMMONS zero)
cc0: CREATIVECOMMONS org publicdomain zero
public-domain: CREATIVECOMMONS org publicdomain mark
public-domain: public DOMAIN mark
public-domain: (released|placed|dedicated|is|are) (in|into|to) the public DOMAIN
public-domain: (ist|sind) GEMEINFREI
public-domain: dans le DOMAINE public
public-domain: (de|en el) DOMINIO público
all-rights-reserved: all rights RESERVED
all-rights-reserved: alle rechte VORBEHALTEN
all-rights-reserved: tous DROITS r[ée]serv[ée]s
all-rights-reserved: todos (los derechos|os direitos) RESERVADOS
all-rights-reserved: tutti i diritti RISERVATI
all-rights-reserved: alle rechten VOORBEHOUDEN
all-rights-reserved: WSZELKIE prawa zastrzeżone
eula: end user (LICENSE|LICENCE) agreement
"""

# Mentions of a license family that do not specify a version or variant.
_MENTION_SIGNATURES = f"""
apache: APACHE (software )?{LICENSE_PATTERN}
bsd: BSD( style| like)? {LICENSE_PATTERN}d?
gpl: GNU (general public {LICENSE_PATTERN}|gpl)
gpl: (under the GPL|GPL {LICENSE_PATTERN}d?)
gpl: (licence publique générale|licencia pública general( de)?) GNU
lgpl: (LESSER general public {LICENSE_PATTERN}|LGPL)
agpl: (AFFERO general public {LICENSE_PATTERN}|AGPL)
gfdl: (GNU free documentation {LICENSE_PATTERN}|GFDL)
mpl: MOZILLA public {LICENSE_PATTERN}
epl: ECLIPSE public {LICENSE_PATTERN}
eupl: (european UNION public {LICENSE_PATTERN}|EUPL)
cecill: CECILL
artistic: the ARTISTIC {LICENSE_PATTERN}
creative-commons: creative COMMONS
creative-commons: some rights RESERVED
"""

# Creative Commons licenses combine conditions, each of which has a short and a long form.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(s|atives|ative works)",
}
_CC_COMBINATIONS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")

# Identifiers that follow the ``SPDX-License-Identifier`` tag. Labels omit a trailing ``.0``.
_SPDX_IDENTIFIERS = """
0BSD AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0
CDDL-1.0 CPL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1
LGPL-3.0 MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL NCSA OpenSSL PostgreSQL Python-2.0 Ruby Unlicense
UPL-1.0 Vim W3C X11 Zlib
"""


def _parse_rules(lines: str, tier: Tier) -> Iterator[Rule]:
    for line in lines.strip().splitlines():
        label, signature = line.split(": ")
        yield Rule(None if label == "-" else label, signature, tier)


def _build_creative_commons_rules() -> Iterator[Rule]:
    for short_form in _CC_COMBINATIONS:
        label = "-".join(["cc", *short_form.split()])
        long_form = " ".join(
            _CC_CONDITIONS[condition] for condition in short_form.split()
        )
        yield Rule(label, f"CC {short_form}", NAME_TIER)
        yield Rule(
            label, f"(creative COMMONS|CC)( {LICENSE_PATTERN})? {long_form}", NAME_TIER
        )
        yield Rule(label, f"CREATIVECOMMONS org licenses {short_form}", NAME_TIER)


def _build_spdx_rules() -> Iterator[Rule]:
    for identifier in _SPDX_IDENTIFIERS.lower().split():
        signature = "SPDX license identifier " + re.sub("[-.]", " ", identifier)
        yield Rule(identifier.removesuffix(".0"), signature, IDENTIFIER_TIER)


RULES = (
    *_parse_rules(_BASE_SIGNATURES, BASE_TIER),
    *_parse_rules(_NEGATION_SIGNATURES, NEGATION_TIER),
    *_build_spdx_rules(),
    *_parse_rules(_LICENSE_TEXT_SIGNATURES, LICENSE_TEXT_TIER),
    *_parse_rules(_NAME_SIGNATURES, NAME_TIER),
    *_build_creative_commons_rules(),
    *_parse_rules(_MENTION_SIGNATURES, MENTION_TIER),
)
